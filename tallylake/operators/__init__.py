"""Generic DataFrame operators, independent of the questionnaire schema."""
