"""Operations on large text collections for training language models."""
