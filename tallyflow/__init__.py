"""tallyflow: word counts, sliding windows, rankings, record parsing and keyed-cell
storage for streams and tables of text messages, built on Spark DataFrames.

The same column expressions and DataFrame operators serve batch tables and
Structured Streaming frames, so a replayed stream and a batch job over the same
rows give the same answer.
"""

__version__ = "0.1.0"
