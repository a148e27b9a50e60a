"""Preparing text for language-model training: filtering, de-duplication, extraction, mixing and tokenising."""
