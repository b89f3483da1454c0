"""kiln: model-data jobs on Spark DataFrames.

Ingest labelled images, texts, word vectors, ratings and parse trees; prepare them
(tokenize, build vocabularies, normalize, augment, pad, shuffle, split and batch);
train small models with full-batch gradient steps whose sums run on the executors;
score tables and streams; and report accuracy and loss as ordinary aggregates.

Subpackages:
    functions  -- Column builders (array maths, hashed random draws, text patterns)
    operators  -- DataFrame-to-DataFrame transforms and aggregates
    sources    -- readers and writers for tables and the binary/text file formats
    plans      -- named end-to-end jobs, each a function of (spark, folder)
    streaming  -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
