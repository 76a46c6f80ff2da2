"""Operators that prepare text, chat and vector tables for training language models."""
