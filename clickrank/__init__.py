"""clickrank: click-through and response prediction as Spark jobs.

The package encodes categorical, multi-valued and numeric features, builds
behaviour histories and sessions from event logs, looks up and crosses
embedding vectors, and trains, scores and evaluates factorization, deep,
sequence and multi-task models, all as DataFrame operations.

Layout:
  functions/  column-level expressions (hashed weights, crosses, sequences)
  operators/  DataFrame-level operators (encoders, lookups, histories, metrics)
  sources/    readers and writers (delimited logs, dictionaries, record shards)
  models/     model families, the distributed trainer and the estimator API
  streaming/  micro-batch scoring and training on Structured Streaming
  plans/      end-to-end jobs over the example tables, taking (spark, folder)
"""

__version__ = "0.1.0"
