"""Query plan helpers shared by the operators: materialization, skew-aware joins and ranking."""
