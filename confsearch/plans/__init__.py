"""Study recipes: evaluating configurations on the labelled data and running studies."""
