"""Jobs that prepare text for training language models, each written as Spark jobs."""
