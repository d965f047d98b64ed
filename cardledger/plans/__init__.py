"""Compositions of operators: the replay, its publication and daily advance."""
