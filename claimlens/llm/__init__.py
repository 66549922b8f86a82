"""Preparing text for language-model training: extraction, de-duplication, filtering, tokens, chat."""
