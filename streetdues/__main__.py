from streetdues.cli import main

main()
