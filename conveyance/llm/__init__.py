"""Operators for preparing language-model training text: filtering, counting, scanning,
deduplication, decontamination, archiving and mixing, each over whole tables."""
