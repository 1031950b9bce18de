"""Operations that prepare text, pages and vectors as training data."""
