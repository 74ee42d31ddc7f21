"""Preparing text for language-model training: deduplication, quality, mixing, tokens, secrets
and chat formatting, each a DataFrame-to-DataFrame job."""
