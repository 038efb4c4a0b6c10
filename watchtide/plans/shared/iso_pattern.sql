'\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):\d{2}:[0-5]\d(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)?'
