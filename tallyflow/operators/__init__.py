"""DataFrame operators, each a function from DataFrame(s) to a DataFrame.  The same
operator serves batch tables and streaming frames unless its docstring says otherwise."""
