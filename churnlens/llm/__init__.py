"""Operations for preparing language-model training data.

Each module holds one operator with its own DataFrame interface; ``jobs`` applies them to the
standard tables. Nothing else in the library imports this package.
"""
