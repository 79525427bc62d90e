"""Tests for the text operators. All documents, pages, labels and toxic examples are synthetic."""
