"""Operations on text corpora for preparing training data."""
