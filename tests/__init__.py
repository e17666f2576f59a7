"""Tests of the martkit jobs and operators."""
