"""Operators that turn raw pages and documents into training data for language models.

All operators take their input column names as parameters and handle edge cases consistently:

- Null text is treated as empty, and an empty table yields an empty result with the usual schema.
- Ids are integers. Where order matters, they sort ascending with nulls last. Ties between rows
  with the same id are broken arbitrarily, but consistently within a run.
- Other columns may have any name. An operator that returns its input rows passes those columns
  through, overwriting any whose name matches one of its output columns.
- Texts are processed whole. Task memory scales with the longest text, not with the table size.
"""
