"""User-supplied components (scorers, language models, tokenizers) and models trained on Spark."""
