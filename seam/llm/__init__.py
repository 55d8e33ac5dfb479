"""Jobs that prepare text corpora for language-model training: quality
scoring, deduplication, decontamination, mixing, sharding, token counts and
token files, plus page extraction and exact vector search."""
