"""changeloom: Spark jobs over database change-data-capture (CDC) message logs.

The library reads a queue's message log (topic, queue, offset, key, body,
born time), parses the JSON change envelopes in the bodies, and builds the
warehouse summaries, mirrors, joins and window reports a data team runs on
such a feed. Every operator is a DataFrame -> DataFrame function, so one
implementation serves batch backfills and Structured Streaming.
"""

__version__ = "0.1.0"
