from memowatch.cli import main

main()
