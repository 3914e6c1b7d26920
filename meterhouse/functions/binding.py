"""Let bindings for SQL expressions."""


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once.

    Spark interprets lambdas instead of generating code for them. This also keeps a rarely taken
    branch from pushing a generated method past the JVM's size limit for compilation.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
