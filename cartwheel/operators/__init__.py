"""DataFrame-to-DataFrame operators.  I/O stays in ``sources`` and ``plans``,
so batch jobs and streaming micro-batches share the same operators."""
