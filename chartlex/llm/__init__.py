"""Operators that prepare text for language-model training.

Quality and toxicity scoring, near-duplicate detection, benchmark decontamination,
personal-data removal, quality rules, source mixing, token counting, token files and
sharding.  Each module holds one operator that works on any DataFrame with a text
column; :mod:`chartlex.llm.jobs` applies them to the ``documents`` table.
"""
