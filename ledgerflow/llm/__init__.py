"""Operators that prepare text corpora for training: filtering, deduplication, scanning, packing.

Every operator takes a DataFrame of documents (`doc_id`, `text`, and any further columns) or of
pages (`page_id`, `url`, `html`) and returns a DataFrame. `corpus` holds the ready-made reports
over a folder of tables.
"""
