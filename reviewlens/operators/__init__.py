"""DataFrame operators (DataFrame -> DataFrame): catalogue, reviews, reports,
lexicon word reports and the sentiment classifier."""
