"""Text corpus preprocessing for language model training.

Each operator takes a DataFrame with its required columns and adds its output columns, overwriting any input
column of the same name. Other columns pass through unless documented otherwise.
Operators that send text to Python workers lower the session's Arrow batch size; see ``frames.limit_arrow_batch_size``.
"""
