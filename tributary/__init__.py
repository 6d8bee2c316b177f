"""tributary: a Spark-native warehouse for video-platform feeds.

Raw CSV feeds of channels, videos and comments are landed with lineage (bronze),
validated against declarative rules with bad rows quarantined (silver), and
published as slowly changing dimensions, snapshot facts and reporting marts (gold).
Every step is a DataFrame operator built from native Spark expressions.
"""

__version__ = "0.1.0"
