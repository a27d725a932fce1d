"""Preparing training text for language models.

Each module is one operation on a table of documents, web pages or conversations:
``language``, ``toxicity``, ``licenses`` and ``url_filter`` judge rows, ``exact_dedup``
and ``near_dedup`` group copies, ``decontaminate`` finds leaked test passages, ``bpe``
and ``chat`` encode text for training, and ``warc`` archives pages.
"""
