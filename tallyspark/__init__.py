"""tallyspark: word counts over text corpora and activity reports over action logs.

Every job is a composition of Spark DataFrame operators.  The layout:

- ``functions``  column expressions: line splitting, tokens, TSV fields, strict ids
- ``sources``    reading the tables and text folders, writing key/value text
- ``operators``  DataFrame -> DataFrame steps: line numbering, header drop,
                 parsing, tokenizing, grouping, histograms, sketches
- ``plans``      end-to-end jobs that read a folder of tables
- ``streaming``  Structured Streaming and incremental versions of the jobs
"""

__version__ = "0.1.0"
