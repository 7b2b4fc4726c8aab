"""quarry: relational operators, text analytics and chess-archive reports as Spark jobs.

Every public function takes and returns DataFrames (or Columns), so Catalyst
plans the whole job; nothing is collected to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
