"""Structured Streaming jobs: topic mirroring and landing, and the window job as a live stream.

Stateful event-time rules that Spark has no native operator for (one watermark for the
whole stream with two thresholds, per-event trailing frames) run in ``foreachBatch``: each
micro-batch is processed with the same batch operators as the backtests, starting from a
small carried state, and every output and state is written under the micro-batch id, so a
retried or restarted batch replaces its own output instead of adding to it.
"""
