"""Operators that prepare text corpora, and the jobs that apply them to stored tables."""
