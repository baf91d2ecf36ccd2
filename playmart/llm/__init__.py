"""Preparing text corpora for language-model training.

Each module is one operator over a table of documents (``doc_id``, ``text``,
``source`` ...): deduplication of rows, passages and near copies, quality
scoring and rules, personal-data spans, tokenisation, language-model scores
and mixing of sources.  The work is partitioned and shuffled by Spark; numpy
handles the bytes of a block of texts inside a task.
"""
