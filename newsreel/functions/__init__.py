"""Column-level building blocks: text cleaning, scoring, age bands, genres,
and the Arrow-batched HTML extraction UDFs."""
