"""Machine learning counterparts of the rule-based scores, trained with Spark ML on features built in Spark."""
