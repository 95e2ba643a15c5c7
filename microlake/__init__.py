"""microlake: Spark-native loading, cleaning and reporting for coded survey and exam microdata.

Subpackages:

- ``functions``: ``Column -> Column`` expressions (accent folding, compact dates, hashed keys,
  answer-sheet scoring, code decoding).
- ``operators``: generic ``DataFrame -> DataFrame`` operators that know nothing about education
  (codebooks, nesting, sentinels, windows, aggregates, joins, profiles, ML).
- ``sources``: the layered lake (read, write, partition replace), raw text scans and the landing zone.
- ``plans``: the education jobs and reports built from those operators.
- ``streaming``: Structured Streaming jobs over arriving exam deliveries.
"""

__version__ = "0.1.0"
