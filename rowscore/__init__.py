"""rowscore: validated, fault-isolated model scoring over Spark tables and streams.

Every job is a plain ``DataFrame -> DataFrame`` function (``rowscore.operators``,
``rowscore.sources``) or a ready-made job over a folder of Parquet tables
(``rowscore.plans``).  Streaming forms live in ``rowscore.streaming``.
"""

__version__ = "0.1.0"
