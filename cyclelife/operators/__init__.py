"""DataFrame-to-DataFrame operators: cycle aggregation and labelling, profiling, exploration,
feature preparation, splitting, nearest neighbours, model selection and evaluation."""
