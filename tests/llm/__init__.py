"""Tests for the corpus operators. All texts, pages and addresses generated by these tests are synthetic."""
