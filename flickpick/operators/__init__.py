"""DataFrame -> DataFrame operators: ratings, ranking, content, CF, baselines, splits, evaluation."""
