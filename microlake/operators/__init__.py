"""Generic ``DataFrame -> DataFrame`` operators. Column names are arguments; nothing here knows
about exams or schools."""
