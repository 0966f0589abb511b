"""Graph algorithms on the messenger's user graph.

Unlike the operators, these functions are iterative and trigger Spark jobs when called. They write intermediate
results to the shared checkpoint directory, which truncates lineage and survives executor loss.
"""
