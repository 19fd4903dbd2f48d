"""Operators for preparing language-model training data: tokenising, quality
rules and models, chat formatting, packing, token files, secret scans and
duplicate removal.  Each module holds one operator; ``queries`` applies them to
the tables of a data folder."""
