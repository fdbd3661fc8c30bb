"""DataFrame operators. Each is a plain function ``f(df, ...) -> DataFrame``."""
