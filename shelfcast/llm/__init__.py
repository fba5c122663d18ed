"""Operators that turn raw web documents into language-model training data."""
