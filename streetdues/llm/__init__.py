"""Text corpus preparation for language model training: extraction, filtering, scoring and packing.

``queries`` applies each operator to the tables in a data directory. Unless documented otherwise, an operator

- reads only the columns that it names, so other columns may have any name; filters pass them through unchanged;
- processes the full text without truncation, and treats null text as an empty string;
- returns a result for every row, including duplicates and rows with a null id;
- returns no rows for an empty table.
"""
