"""Column expressions. All of them run inside the JVM, with ANSI mode on or off."""
