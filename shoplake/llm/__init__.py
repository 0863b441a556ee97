"""Operations that prepare text corpora for training language models.

Nothing else in the library imports this subpackage. Tables follow one layout:
``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html), ``benchmark`` (item_id, text) and ``labels`` (doc_id, quality, toxic).
"""
