{{daily_scores}}
