"""Column expressions that run entirely in the JVM, without Python UDFs.

Most are built as SQL strings. Each Column API operation is a call into the JVM, and casting a
trip's fields takes hundreds of operations, which would add seconds to every job.
"""
