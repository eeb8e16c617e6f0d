"""DataFrame -> DataFrame steps. None of them runs an action; callers decide when to run."""
