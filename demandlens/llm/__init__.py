"""Operations that prepare text corpora for language-model training: scoring, deduplication, extraction, encoding."""
