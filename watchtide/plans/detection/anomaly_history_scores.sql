{{history_scores}}
