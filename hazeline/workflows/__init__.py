"""Multi-step pipelines that persist their outputs: data layers, revised readings and experiments."""
