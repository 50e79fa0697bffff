"""rivulet: text, log, stream and model analytics on Spark DataFrames.

The package is organised by role:

* ``sources``   – readers for text lines, delimited files, LIBSVM, tables and
  message-bus envelopes (batch and streaming).
* ``functions`` – Column expressions (tokenizers, UTF-8 repair, n-grams,
  stamp parsing, vector helpers).  They stay inside Spark's code generation.
* ``operators`` – DataFrame-to-DataFrame building blocks (counts, scores,
  dictionaries, latest versions, top-k, joins).
* ``sinks``     – writers for text, delimited files, tables, JDBC, documents,
  wide-column cells and envelope files.
* ``plans``     – end-to-end batch jobs composed from the above.
* ``streaming`` – Structured Streaming jobs over the message envelope.
* ``models``    – regression training and scoring on DataFrames.
* ``cli``       – ``spark-submit`` entry points for the file-based jobs.
"""

__version__ = "0.1.0"
