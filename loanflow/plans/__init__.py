"""End-to-end batch jobs. Each reads named inputs and writes its results under a data root."""
