"""Preparing text, page and vector corpora for language-model training, as Spark jobs."""
