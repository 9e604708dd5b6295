from pollweave.cli import main

main()
