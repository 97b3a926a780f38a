"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns DataFrames:

* ``warc`` - web archives rewritten as one gzip member per record, with offsets
* ``html_text`` - main text of web pages by container paths agreed per host
* ``near_duplicates`` - groups of near-identical documents by MinHash
* ``fingerprints`` - content-defined chunk fingerprints and their containment
* ``nearest`` - exact inner-product search with KD-trees
* ``chat`` - chat templates with loss masks
* ``line_dedup`` - repeated lines across documents
* ``toxicity`` - weighted lexicon scores
* ``packing`` - token sequences of fixed length
* ``mixing`` - interleaving of sources by target weight
* ``language`` - language identification with models of word pieces
* ``phrases`` - phrases whose words occur together more often than apart
* ``repetitions`` - stretches that repeat the same words periodically

``queries`` applies them to the tables of a folder.
"""
