"""corpuslens: compare the language of text sources with Spark.

The package is a set of DataFrame-to-DataFrame functions:

* ``corpuslens.functions`` - column expressions (tokenizers, date parsing).
* ``corpuslens.sources`` - readers and writers (Parquet tables, delimited
  export files, event lists, CSV reports).
* ``corpuslens.operators`` - the analyses (term counts, vocabularies,
  divergence, event windows, principal components, topic models,
  approximate summaries, current-article merges).
* ``corpuslens.plans`` - end-to-end jobs over a folder of tables, one
  function per published query.
* ``corpuslens.streaming`` - incremental versions of the counting jobs
  on Structured Streaming.
"""

__version__ = "0.1.0"
