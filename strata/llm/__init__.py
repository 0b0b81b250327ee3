"""Operators for preparing language-model training text: cleaning, deduplication, decontamination,
personal data and secrets, language identification, mixing, token counts and scoring."""
