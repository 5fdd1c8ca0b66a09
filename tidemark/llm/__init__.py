"""Operations on text corpora for language-model training data: filters, near-duplicate removal, scoring, packing and archives.

Every operator takes DataFrames and column names and returns a DataFrame.
Workers need this package importable (installed, or shipped with the job).
"""
