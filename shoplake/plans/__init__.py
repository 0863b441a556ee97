"""plans of shoplake."""
